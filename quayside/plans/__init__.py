"""Batch load plans: warehouse loads of the order fact table and archive maintenance."""
