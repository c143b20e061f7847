"""Loads and routing over raw tables read as streams."""
