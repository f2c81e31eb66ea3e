"""A toxicity classifier: a convolutional network over hashed words, calibrated by language."""
