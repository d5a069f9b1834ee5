"""Table cleaning, profiling and type inference."""
