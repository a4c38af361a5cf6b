"""Sources and sinks: datasets, landing directories, topics and keyed tables."""
