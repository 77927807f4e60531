"""Signal processing operators for DataFrames of bounded-size audio blocks."""
