"""Interfaces for user-supplied text models, with adapters and offline stubs."""
