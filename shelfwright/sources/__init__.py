"""Data sources and sinks: input folders, versioned output folders, exports and metadata providers."""
