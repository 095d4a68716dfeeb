"""Exact radius, nearest-neighbour and cluster searches, expressed as equi-joins on grid cells."""
