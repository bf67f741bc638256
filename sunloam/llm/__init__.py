"""Text corpus preparation for language-model training: filtering, deduplication and tokenisation.

Operators take and return DataFrames. They process full texts of any length and return an empty
DataFrame for empty input. Unless documented otherwise, they preserve all input rows and columns,
and output columns overwrite input columns with the same name. The rest of the library does not
depend on this package.
"""
