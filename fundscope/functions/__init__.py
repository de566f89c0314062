"""Pure ``Column`` expressions: no shuffles, usable in batch and streaming plans alike."""
