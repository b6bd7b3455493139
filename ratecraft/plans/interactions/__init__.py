"""Detection, testing and fitting of factor interactions missing from a GLM."""
