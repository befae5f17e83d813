"""Composed jobs: landing a crawl, the end-to-end page summary and the whole catalogue workflow."""
