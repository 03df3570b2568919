"""New equations and models fitted to felled and standing tree data."""
