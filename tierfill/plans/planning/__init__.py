"""Weekly supply planning: commit quantities and limiting components."""
