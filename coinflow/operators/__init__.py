"""DataFrame-to-DataFrame operators: decoding, windows, as-of valuation,
blocks, documents and reports.  Each takes DataFrames (or a feed folder)
and returns a DataFrame plan; nothing is collected to the driver."""
