"""Writers: the landing store and catalog publication of views and tables."""
