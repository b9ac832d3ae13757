-- uses: disgenet_tables
SELECT * FROM disgenet_tables
