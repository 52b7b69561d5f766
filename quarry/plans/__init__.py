"""The epidemic and music jobs composed from operators."""
