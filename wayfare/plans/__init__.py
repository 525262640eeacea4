"""The flight and trip analyses, as functions of DataFrames."""
