"""DataFrame -> DataFrame operators for listing analytics."""
