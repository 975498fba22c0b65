"""NumPy kernels that run on executors, processing one block of texts at a time."""
