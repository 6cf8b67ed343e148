"""The pipeline's DataFrame-to-DataFrame transformations. None of them writes files."""
