"""Readers for the landed feeds and their arrival manifest."""
