"""DataFrame -> DataFrame operators of the chess and text jobs."""
