SELECT * FROM unified
