"""Models fitted to the ratings: user segments, rating biases and latent factors."""
