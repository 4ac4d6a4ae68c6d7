"""Lazy DataFrame -> DataFrame operators over trips, zones, corrections and lines."""
