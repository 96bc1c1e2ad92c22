"""The response network: a multilayer perceptron over learned symbol embeddings, dose and time."""
