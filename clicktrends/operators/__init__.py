"""Reusable DataFrame operators: ranking, smoothing, sketches, schema resolution, sized joins."""
