"""Column expressions: values and units, dates, planar geometry."""
