"""Analyses beyond the standard reports: demand, riders, stations, routes and bikes."""
