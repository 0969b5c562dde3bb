"""Small test cases with hand-computed expected rows, covering each query's boundary conditions."""
