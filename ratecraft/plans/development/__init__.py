"""Claims development: triangles, ultimate projections and reporting gap estimation."""
