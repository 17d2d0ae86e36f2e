"""Backdated credit notes, corrections and voids, and their effect on reported revenue."""
