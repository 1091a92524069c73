"""Jobs: compositions of operators that also persist their stages."""
