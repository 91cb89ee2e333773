"""Column expressions: time conversion, tag decoding, classifiers."""
