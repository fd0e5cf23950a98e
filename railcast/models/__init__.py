"""Delay models that use distributed training and are small enough to ship with every task."""
