"""Behaviour models built from session data: prediction, segmentation and bot detection."""
