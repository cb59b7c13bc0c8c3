"""Jobs that process the event log of a service and configuration registry."""
