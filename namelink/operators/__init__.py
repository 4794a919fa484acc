"""DataFrame -> DataFrame steps of the matchers and table maintenance."""
