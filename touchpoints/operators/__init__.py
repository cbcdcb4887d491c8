"""DataFrame operators of the attribution job: journeys, packing, scoring, reports, checks."""
