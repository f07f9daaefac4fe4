"""Machine learning jobs. Those with a model expose `train`, which saves it to a directory, and `predict`, which loads it."""
