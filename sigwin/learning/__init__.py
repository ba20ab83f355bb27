"""Models and their distributed training: autoencoders, linear classifiers and neighbour embeddings (t-SNE)."""
