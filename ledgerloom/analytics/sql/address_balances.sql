WITH @include balances
SELECT * FROM balances
