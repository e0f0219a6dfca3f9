"""The warehouse models: staging, intermediate, marts, reports and checks."""
