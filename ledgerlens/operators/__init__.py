"""DataFrame -> DataFrame operators: normalize, clean, aggregate, flag, profile, usage."""
