"""The bike-share models: silver staging, station history, dimensions, facts, checks, reports."""
