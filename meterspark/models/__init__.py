"""Training, inference, persistence and evaluation for the energy and weather models."""
