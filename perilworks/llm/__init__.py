"""Text corpus preprocessing for language model training; see README.md in this directory."""
