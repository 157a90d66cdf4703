"""Generic DataFrame operators: hierarchies, versions, returns, targets, grids."""
