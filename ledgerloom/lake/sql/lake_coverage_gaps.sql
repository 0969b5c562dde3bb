WITH @include coverage_problems
SELECT * FROM coverage_problems
