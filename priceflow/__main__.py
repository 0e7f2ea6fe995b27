from priceflow.cli import main

main()
