"""Transit network analysis: stops, geography, passenger flows and paths."""
