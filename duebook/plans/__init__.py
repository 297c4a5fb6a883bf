"""The accounting rules as lazy DataFrame plans, which the jobs select from and combine."""
