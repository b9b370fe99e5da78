"""E-commerce metrics, implemented as transformations of event or point DataFrames."""
