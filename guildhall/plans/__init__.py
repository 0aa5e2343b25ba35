"""Orchestration of multi-step jobs: write order and recovery of interrupted runs."""
