"""Batch jobs that apply the update feeds to stored tables instead of reloading them."""
