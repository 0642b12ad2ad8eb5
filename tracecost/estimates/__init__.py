"""Sketches, sampling and fitted models. Results are approximate but reproducible."""
