"""Reading and writing corpus lines, saved statistics and scores, reports and documents."""
