"""Readers and writers for tables, text feeds, raster layers and map layers."""
