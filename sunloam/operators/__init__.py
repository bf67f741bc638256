"""Generic DataFrame transformations, including grids and ranges, with no crop or weather logic."""
