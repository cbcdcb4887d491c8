"""Stream and increment maintenance of journeys, credit, reports and scores."""
