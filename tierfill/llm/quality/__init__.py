"""A quality classifier: kernel ridge regression over document statistics."""
