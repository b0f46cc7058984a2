"""Distributed training and scoring of click, slot and rating models."""
