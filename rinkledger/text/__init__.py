"""Word statistics over unstructured text."""
