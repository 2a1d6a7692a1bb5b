"""State tracking for cycles, steps, batches and jobs submitted to the platform."""
