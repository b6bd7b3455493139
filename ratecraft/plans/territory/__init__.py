"""Postcode sector geography and spatially smoothed territory factors."""
