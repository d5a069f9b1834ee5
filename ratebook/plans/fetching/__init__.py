"""Page fetching and decoding."""
